"""Multi-step warehouse jobs: full build, day refresh, late-delivery refresh and backfill."""
