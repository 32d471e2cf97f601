-- Latest change of every genre.
SELECT id, arg_max(name, modified) AS name, max(modified) AS modified FROM genre GROUP BY id
