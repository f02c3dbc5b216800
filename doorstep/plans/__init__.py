"""Entry points for jobs and reports.

Every public function takes a SparkSession and an input directory and returns a DataFrame. Functions that
write tables also take an output directory, and those that timestamp rows take a run time.
"""
