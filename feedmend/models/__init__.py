"""Models trained on the policy table and the feeds."""
