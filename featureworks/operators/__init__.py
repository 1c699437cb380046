"""DataFrame operators: grouping, feature transforms, splits, batches, scoring and reports."""
