"""DataFrame-to-DataFrame operators: quality rules, SCD, DML, history, layout, vault."""
