"""Table-agnostic cleansing rules, implemented as native column expressions."""
