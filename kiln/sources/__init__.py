"""Reading raw extracts and keeping warehouse tables."""
