-- review_consensus
-- uses: _consensus
SELECT * FROM consensus
