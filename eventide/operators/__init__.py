"""DataFrame-to-DataFrame operators; each takes batch or streaming input where Spark allows."""
