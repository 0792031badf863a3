"""I/O for stored tables, delivered CSV files and intermediate files passed between jobs."""
