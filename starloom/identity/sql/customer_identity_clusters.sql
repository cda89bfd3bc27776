WITH RECURSIVE numbers AS (
    SELECT DISTINCT cst_id, nullif(upper(rtrim(cst_key, ' ')), '') AS number FROM crm_cust_info WHERE cst_id IS NOT NULL
), reachable(cst_id, other_id) AS (
    SELECT DISTINCT cst_id, cst_id FROM numbers
    UNION
    SELECT reachable.cst_id, there.cst_id
    FROM reachable JOIN numbers AS here ON here.cst_id = other_id JOIN numbers AS there ON there.number = here.number
)
SELECT cst_id, min(other_id) AS master_id, count(*) AS cluster_size FROM reachable GROUP BY cst_id
