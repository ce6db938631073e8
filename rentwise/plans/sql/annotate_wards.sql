SELECT * FROM wards
