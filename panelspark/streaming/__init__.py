"""Streaming jobs: the panel, the merged panel and the ranked slices kept current as lines arrive."""
