"""Writers for published runs, export formats, batch-updated tables and shared scratch space."""
