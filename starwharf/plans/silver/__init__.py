"""The clean (silver) layer: typed, normalised and deduplicated order lines."""
