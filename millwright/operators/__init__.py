"""DataFrame transformations that handle data skew when one machine has most of the rows."""
