"""DataFrame-to-DataFrame operators: validation, feed transforms, file choice,
merging and reshaping."""
