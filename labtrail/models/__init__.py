"""Cross-validated boosted trees with blending and stacking, built on Spark MLlib."""
