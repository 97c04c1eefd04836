"""Load jobs: from the source database through the raw zone to processed and warehouse tables."""
