"""DataFrame-to-DataFrame operators: cleaning, Gold aggregates and analyses of Silver."""
