"""DataFrame-to-DataFrame operators: cleaning, profiling, reports, marts, quality checks,
sketches, pricing, staff queries, generation and models."""
