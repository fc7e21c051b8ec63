"""Feature engineering: aggregate a typed log into one row of numeric features per student."""
