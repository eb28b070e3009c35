"""DataFrame operators for pagination, flattening, cleaning and loading, plus the skew-safe primitives they use."""
