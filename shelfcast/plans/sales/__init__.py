"""Plans for merging sales, building reports and applying incremental updates."""
