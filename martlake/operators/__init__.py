"""DataFrame operators: cleaning, constraints, star schema, reports, profiling,
versioned table changes, text and segmentation steps."""
