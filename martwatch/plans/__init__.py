"""Jobs organized by domain. Each domain's `queries` module runs its jobs against an input folder."""
