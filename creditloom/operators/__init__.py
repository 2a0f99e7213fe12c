"""DataFrame operators: profiling, features, labelling, encoding, splitting and metrics."""
