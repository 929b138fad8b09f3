"""Layer plans (raw -> clean -> bronze -> silver -> gold) and the named jobs."""
