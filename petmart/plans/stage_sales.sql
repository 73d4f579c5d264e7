-- on staged sales
SELECT * FROM staged
