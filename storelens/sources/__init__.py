"""Reading raw extracts and writing table snapshots."""
