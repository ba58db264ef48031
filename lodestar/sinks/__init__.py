"""Writers: CSV and JSON Lines folders, catalog tables and the lake."""
