"""Apply new and corrected wells from the staging area to the plate feed and its rates."""
