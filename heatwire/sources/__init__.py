"""Sources that read and decode text and CSV files, landing folders, message topics and replayed tables."""
