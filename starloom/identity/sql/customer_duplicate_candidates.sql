-- Edits are counted on lists of characters, since DuckDB's levenshtein counts bytes.
-- uses: customer_demographics
WITH people AS (
    SELECT DISTINCT cst_id, bdate, regexp_extract_all(upper(cst_firstname || ' ' || cst_lastname), '(?s).') AS letters
    FROM customer_demographics
    WHERE cst_firstname <> '' AND cst_lastname <> '' AND bdate >= DATE '1924-01-01'
)
SELECT a.cst_id AS customer_id_a, b.cst_id AS customer_id_b, min(bdate) AS birthdate,
       (a.letters <> b.letters)::INTEGER AS name_edits
FROM people AS a JOIN people AS b USING (bdate)
WHERE a.cst_id < b.cst_id
  AND list_bool_or([a.letters[1:i] = b.letters[1:i] AND (a.letters[i + 2:] IN (b.letters[i + 1:], b.letters[i + 2:])
                                                         OR a.letters[i + 1:] = b.letters[i + 2:])
                    FOR i IN range(len(a.letters) + 1)])
GROUP BY ALL
