"""Plans: how operators compose into layers, refresh jobs and named reports."""
