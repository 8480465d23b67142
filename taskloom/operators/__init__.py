"""DataFrame-to-DataFrame transformations. Each processes all tenants at once."""
