"""DataFrame operators: extraction, cleaning, keyed state, pagination, documents."""
