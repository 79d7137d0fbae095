"""DataFrame-to-DataFrame operators: parsing, IP geography, day slices,
reports, traffic analytics, history, sessions and data quality."""
