"""Identity resolution: determine which customer records belong to the same person."""
