SELECT * FROM issues WHERE issue_type = 'horário indesejado'
