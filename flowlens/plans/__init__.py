"""The product: flow cleaning and reports, packet and message pipelines."""
