"""Streaming table updates from forms and sheets, including out-of-order and arbitrarily late data."""
