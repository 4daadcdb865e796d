"""Batch jobs that write output. Each can be safely interrupted and restarted at any point."""
