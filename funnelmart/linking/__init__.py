"""Record linkage and graph analysis of the job-developer network."""
