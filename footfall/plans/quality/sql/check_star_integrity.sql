SELECT * FROM ${star_findings}
