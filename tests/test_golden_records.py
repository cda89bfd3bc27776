"""Tests for customer golden records. All customers and their dirty records are synthetic."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F
from starloom.identity.jobs import customer_golden_records
from starloom.sources.schemas import CUSTOMERS, DEMOGRAPHICS, LOCATIONS
from starloom.sources.tables import read_table
from tests.support import collect_tuples, write_tables

BORN = date(1980, 5, 6)
OLD = date(2020, 1, 1)
NEW = date(2024, 1, 1)


def test_records_are_linked_by_customer_number_or_by_birth_date_and_name(
    spark, tmp_path
):
    tables = {
        CUSTOMERS: [
            (1, " kn1", "Mira", "Velt", "S", None, OLD),
            (2, "KN1", "Mirra", "Velt", None, None, OLD),
            (2, "KN2", "Mira", "Velt", "M", None, date(2022, 1, 1)),
            (3, "KN3", " Mira", "Veld", "?", None, NEW),
            (4, "KN4", "Otto", "Kamm", None, "M", OLD),
            (5, "KN5", "Otto", "Kamm", None, None, OLD),
            (6, " ", None, None, None, None, None),
            (7, None, None, "", None, None, None),
            (None, "KN4", "Otto", "Kamm-Lind", None, None, NEW),
        ],
        DEMOGRAPHICS: [
            ("NASNASKN1", BORN, "F"),
            (" NASKN3", BORN, None),
            ("KN4", date(1900, 1, 1), "F"),
            ("KN5", date(1900, 1, 1), None),
            ("NASKX9", BORN, "M"),
        ],
        LOCATIONS: [
            ("KN_1", "US"),
            ("KN–2", "DE"),
            ("KN 2", "de"),
            ("KN-2", "Japan"),
            ("KN-3", " "),
            (None, "US"),
        ],
    }
    assert sorted(
        collect_tuples(customer_golden_records(spark, write_tables(tmp_path, tables)))
    ) == [
        (
            "CRM:1",
            1,
            "KN3",
            "Mira",
            "Veld",
            "Married",
            "Female",
            BORN,
            "Germany",
            OLD,
            3,
            4,
        ),
        ("CRM:4", 4, "KN4", "Otto", "Kamm-Lind", "n/a", "Male", None, "n/a", OLD, 1, 2),
        ("CRM:5", 5, "KN5", "Otto", "Kamm", "n/a", "n/a", None, "n/a", OLD, 1, 1),
        ("CRM:6", 6, None, None, None, "n/a", "n/a", None, "n/a", None, 1, 1),
        ("CRM:7", 7, None, None, None, "n/a", "n/a", None, "n/a", None, 1, 1),
        ("ERP:KX9", None, "KX9", None, None, "n/a", "Male", BORN, "n/a", None, 0, 0),
    ]
