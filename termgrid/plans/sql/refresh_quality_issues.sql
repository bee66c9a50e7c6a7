SELECT * FROM issues SEMI JOIN processed_versions USING (version_id)
