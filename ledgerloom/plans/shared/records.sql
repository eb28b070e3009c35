-- A record table with its doc parsed.
(SELECT * REPLACE (@parsed{doc} AS doc) FROM $1)
