"""Query plans: the published views, dashboard datasets, findings and refresh jobs."""
