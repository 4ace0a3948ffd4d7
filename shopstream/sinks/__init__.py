"""Writers for the serving tables, archives and streams."""
