-- One document per genre.
SELECT DISTINCT id, name FROM genre
