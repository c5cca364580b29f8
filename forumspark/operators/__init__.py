"""DataFrame operators: versions, tags, threads, sentiment, experts, features."""
