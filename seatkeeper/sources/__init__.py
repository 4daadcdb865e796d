"""Input tables and the output stores that jobs read and write."""
