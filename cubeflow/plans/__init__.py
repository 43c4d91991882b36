"""Jobs: each takes a Spark session and a folder of captured tables and
returns a DataFrame; jobs that store tables write under the shared folder."""
