"""DataFrame operations that preserve parallelism under data skew."""
