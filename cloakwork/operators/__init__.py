"""DataFrame operators: rule application, routing, validation, audit change tables, reshaping, claims analytics."""
