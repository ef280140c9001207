"""DataFrame-to-DataFrame operators, independent of any data source or sink."""
