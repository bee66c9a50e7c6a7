SELECT * FROM issues WHERE issue_type = 'desadequado'
