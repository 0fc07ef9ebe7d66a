"""DataFrame-to-DataFrame building blocks used by the queries and jobs."""
