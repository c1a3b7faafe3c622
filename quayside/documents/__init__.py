"""Document collections: loading, exporting, copying, aliases and snapshots."""
