"""The sales warehouse: raw (bronze), cleansed (silver) and star schema (gold) layers, and their loads."""
