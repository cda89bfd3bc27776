"""Build one golden record per person by merging their linked CRM and ERP records.

1. Normalize customer numbers: convert to upper case and strip spaces, separators and ERP prefixes.
2. Assign each number the most frequent birth date, gender and country among its ERP rows.
3. Link CRM ids that ever shared a number, or that share a birth date and have names within edit
   distance 1. Records without an id are linked the same way. Each connected component is one person.
4. Take each attribute from the person's latest record with a known value.

A number that appears only in the ERP also counts as a person, with no ids or name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    lower,
    nullif,
    regexp_replace,
    struct,
    to_json,
    upper,
    when,
    xxhash64,
)

from starloom.functions.columns import ColumnOrName, as_column, fill_null
from starloom.functions.text import UNKNOWN, coalesce_known
from starloom.identity.matching import full_name, identity_key, with_master_id
from starloom.operators.components import link_by_shared_value
from starloom.operators.joins import Lookup, enrich
from starloom.operators.rows import require_keys, union_all
from starloom.operators.similarity import find_single_edit_pairs
from starloom.operators.skew import skew_join
from starloom.plans import silver
from starloom.quality.checks import EARLIEST_BIRTHDATE
from starloom.sources.schemas import CUSTOMERS, EXTRACT_SCHEMAS
from starloom.sources.scratch import stage


def normalize_customer_number(number: ColumnOrName) -> Column:
    """Upper-case a customer number and strip non-alphanumerics and ERP prefixes. Return null if nothing remains."""
    alphanumeric = regexp_replace(upper(number), r"[^\p{L}\p{N}]", "")
    return nullif(
        regexp_replace(alphanumeric, f"^(?:{silver.ERP_PREFIX})++", ""), lit("")
    )


def _nullify_unknown(text: ColumnOrName) -> Column:
    return when(~lower(text).isin("", UNKNOWN), as_column(text))


def build_erp_profiles(demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each attribute's most frequent known value per normalized number. Ties go to the greatest value."""
    number = normalize_customer_number("cid").alias("number")
    plausible_birthdate = when(
        col("bdate") >= lit(EARLIEST_BIRTHDATE), col("bdate").cast("string")
    )
    attribute_dfs = [
        demographics.select(
            number,
            plausible_birthdate.alias("birthdate"),
            _nullify_unknown("gen").alias("erp_gender"),
        ),
        locations.select(number, _nullify_unknown("cntry").alias("country")),
    ]
    value_counts = (
        union_all(
            df.unpivot("number", None, "attribute", "value") for df in attribute_dfs
        )
        .filter(isnotnull("number"))
        .groupBy("number", "attribute", "value")
        .agg(count("value").alias("votes"))
    )

    def most_frequent_value(attribute: str) -> Column:
        return F.max(when(col("attribute") == attribute, struct("votes", "value")))[
            "value"
        ]

    return value_counts.groupBy("number").agg(
        most_frequent_value("birthdate").cast("date").alias("birthdate"),
        most_frequent_value("erp_gender").alias("erp_gender"),
        most_frequent_value("country").alias("country"),
    )


def _links(records: DataFrame) -> DataFrame:
    named_records = require_keys(
        records.select("entry", "birthdate", full_name().alias("name")),
        ["birthdate", "name"],
    )
    identities = named_records.select("entry", identity_key("name").alias("persona"))
    representatives = identities.groupBy("persona").agg(F.min("entry").alias("entry"))
    fuzzy_matches = enrich(
        stage(find_single_edit_pairs(named_records, "birthdate", "name")),
        *(
            Lookup(
                representatives,
                identity_key(f"text_{side}"),
                "persona",
                [col("entry").alias(side)],
            )
            for side in "ab"
        ),
    )
    return union_all(
        [
            link_by_shared_value(records, "entry", "number"),
            link_by_shared_value(identities, "entry", "persona"),
            fuzzy_matches.select("a", "b"),
        ]
    )


def link_customer_records(raw_customers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Standardise the CRM records and add each one's ``number``, ERP profile and resolved ``person``.

    Each graph node (``entry``) represents all records with the same id, or a record without an id. A person
    is identified by their smallest entry, and entries with an id sort first. Extra columns pass through.
    """
    content_hash = xxhash64(to_json(struct(*EXTRACT_SCHEMAS[CUSTOMERS].names)))
    entry = struct(
        isnull("cst_id").alias("lacks_id"), coalesce("cst_id", content_hash).alias("id")
    )
    crm = raw_customers.withColumns(
        {"number": normalize_customer_number("cst_key"), "entry": entry}
    )
    records = stage(
        skew_join(silver.standardise_customers(crm), profiles, "number", "left")
    )
    return with_master_id(records, _links(records), "entry").withColumnRenamed(
        "master_id", "person"
    )


def _latest_non_null(value: ColumnOrName) -> Column:
    """Return the group's latest non-null value. Ties go to the greatest id, then the greatest value."""
    sort_key = struct("cst_create_date", "cst_id", as_column(value).alias("value"))
    return F.max(when(isnotnull(value), sort_key))["value"]


def build_golden_records(
    raw_customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Merge all raw CRM records and the two cleansed ERP tables into one row per person."""
    profiles = stage(build_erp_profiles(demographics, locations))
    customers = (
        link_customer_records(raw_customers, profiles)
        .groupBy("person")
        .agg(
            *(_latest_non_null(name).alias(name) for name in profiles.columns),
            *(
                _latest_non_null(_nullify_unknown(name)).alias(name)
                for name in silver.CUSTOMER_ATTRIBUTES
                if name != "cst_key"
            ),
            F.min("cst_create_date").alias("first_seen"),
            count_distinct("cst_id").alias("customer_ids"),
            count("*").alias("crm_records"),
        )
    )
    erp_only = skew_join(
        profiles,
        raw_customers.select(normalize_customer_number("cst_key").alias("number")),
        "number",
        "anti",
    )
    person = col("person")
    person_key = (
        when(person.isNull(), concat(lit("ERP:"), "number"))
        .when(person.lacks_id, concat(lit("RECORD:"), F.hex(person.id)))
        .otherwise(concat(lit("CRM:"), person.id))
    )
    return customers.unionByName(erp_only, allowMissingColumns=True).select(
        person_key.alias("person_key"),
        when(~person.lacks_id, person.id).alias("master_id"),
        col("number").alias("customer_number"),
        col("cst_firstname").alias("first_name"),
        col("cst_lastname").alias("last_name"),
        fill_null("cst_marital_status", UNKNOWN).alias("marital_status"),
        coalesce_known("cst_gndr", "erp_gender").alias("gender"),
        "birthdate",
        fill_null("country", UNKNOWN).alias("country"),
        "first_seen",
        *(fill_null(name, 0).alias(name) for name in ("customer_ids", "crm_records")),
    )
