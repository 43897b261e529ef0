"""Match documents by the Jaccard similarity of their word n-grams. ``join`` is the entry point."""
