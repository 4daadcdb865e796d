SELECT *
FROM {{service_calls}}
WHERE log_time IS NOT NULL
    AND (method_name LIKE '%StreamAssist%'
        OR method_name LIKE '%SearchService.Search%'
        OR method_name LIKE '%ConversationalSearchService.AnswerQuery%'
        OR method_name LIKE '%ConversationalSearchService.ConverseConversation%')
