"""General-purpose DataFrame operators that Spark lacks, designed so that a skewed key cannot overload a task."""
