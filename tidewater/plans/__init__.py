"""The marine warehouse jobs: cleaning, the star, queries, reports and the full refresh."""
