-- needs: m_scorecard
SELECT * FROM m_scorecard
