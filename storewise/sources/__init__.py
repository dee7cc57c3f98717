"""Table sources: reproducible generation of order, product and inventory tables."""
