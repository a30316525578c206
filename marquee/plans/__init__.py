"""Compositions of operators: the Gold marts, dashboard reads and refresh jobs."""
