"""Writers for tables and text formats. Large outputs are directories of ordered part files."""
