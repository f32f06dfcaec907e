"""Reading the daily export and keeping the warehouse tables."""
